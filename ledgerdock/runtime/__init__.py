"""What every job needs from its cluster: a session, shared storage and small metadata tables."""
