"""What jobs need from the cluster besides DataFrames: files, shared scratch space and concurrent actions."""
