"""Jobs: each applies operators to a warehouse, logs its steps and publishes all its changes at once."""
