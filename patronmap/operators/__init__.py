"""DataFrame operators that return DataFrames or small fitted models and write no output."""
