"""Jobs and named queries: each reads the input tables from a data folder and runs operators."""
