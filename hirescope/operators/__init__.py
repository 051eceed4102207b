"""DataFrame -> DataFrame building blocks; import from the submodules."""
