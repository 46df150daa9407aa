"""DataFrame operators parameterized by column names and grouping keys, independent of file I/O."""
