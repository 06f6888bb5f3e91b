"""Jobs that build, sync and maintain the mirror."""
