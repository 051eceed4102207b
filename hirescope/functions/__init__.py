"""Column -> Column rules; import from the submodules."""
