"""Stage functions from DataFrames to a DataFrame, with no actions or paths inside."""
