"""Jobs that validate their input and then write it. Each is safe to rerun after an interruption."""
