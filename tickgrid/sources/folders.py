"""Folder listing and metadata file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

# By default, a file stream skips files over a week older than the newest one, such as restored files.
UNLIMITED_FILE_AGE = "36500d"

# Paths reserved or created by this process. Only these may be deleted.
_made_in_this_run: set[str] = set()


class HadoopFolder:
    """A folder accessed through the session's Hadoop configuration. Entry names are relative paths."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._as_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._as_path(str(location))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._files.makeQualified(root).toString().rstrip("/")

    def path(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.uri}/{name}"

    def new_name(self, parent: str) -> str:
        """Generate a unique name under ``parent`` and mark it as owned by this run."""
        name = f"{parent}/{uuid.uuid4().hex}"
        self.note_own(name)
        return name

    def note_own(self, *names: str) -> None:
        """Mark these entries as owned by this run."""
        _made_in_this_run.update(map(self.path, names))

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._as_path(self.path(name)))

    def remove_if_own(self, name: str) -> bool:
        """Delete an entry if this run owns it, and return whether it was deleted."""
        return self.path(name) in _made_in_this_run and self._files.delete(
            self._as_path(self.path(name)), True
        )

    def create_folder(self, name: str) -> None:
        """Create a folder if it does not exist."""
        self._files.mkdirs(self._as_path(self.path(name)))

    def find(self, pattern: str, last: int | None = None) -> list[str]:
        """Return the sorted names that match a glob pattern, optionally limited to the final ``last`` matches."""
        matches = self._files.globStatus(self._as_path(self.path(pattern))) or []
        indexes = range(len(matches))
        depth = pattern.count("/") + 1
        paths = (
            matches[index].getPath().toString()
            for index in (indexes[-last:] if last else indexes)
        )
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._as_path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, name: str) -> str:
        """Read the first line of a UTF-8 file of any size, stripping any byte order mark."""
        stream = self._files.open(self._as_path(self.path(name)))
        try:
            java_io = self._jvm.java.io
            line = java_io.BufferedReader(
                java_io.InputStreamReader(stream, "UTF-8")
            ).readLine()
            return (line or "").removeprefix("\ufeff")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._as_path(self.path(temp_name)), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)
        self.note_own(name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise ``FileExistsError`` if the target already exists."""
        target = self._as_path(self.path(new_name))
        if self._files.exists(target):
            raise FileExistsError(self.path(new_name))
        if not self._files.exists(target.getParent()):
            self._files.mkdirs(target.getParent())
        if not self._files.rename(self._as_path(self.path(name)), target):
            raise OSError(f"could not rename {self.path(name)} to {new_name}")
