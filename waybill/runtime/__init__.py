"""What all layers need from the cluster: a session, shared folders and concurrent actions."""
