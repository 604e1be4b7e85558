"""Column expressions and codecs shared by the jobs."""
