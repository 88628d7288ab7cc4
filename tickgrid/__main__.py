"""Entry point for ``python -m tickgrid`` and ``spark-submit``."""

from tickgrid.cli import main

if __name__ == "__main__":
    main()
