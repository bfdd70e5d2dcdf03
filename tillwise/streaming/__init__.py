"""Jobs that incrementally update stored tables as purchases arrive."""
