"""Jobs that validate the mirrored data against the source database's constraints."""
