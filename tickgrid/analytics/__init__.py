"""Price pattern, trend, regional and competition analytics. Every function takes and returns DataFrames."""
