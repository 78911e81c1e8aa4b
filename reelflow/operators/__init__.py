"""DataFrame -> DataFrame building blocks, each a plain function of column names."""
