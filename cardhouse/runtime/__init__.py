"""What every job needs from the cluster: a session, size checks, file operations and shared working space."""
