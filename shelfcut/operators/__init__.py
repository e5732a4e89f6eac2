"""DataFrame -> DataFrame operators of the markdown planning run."""
