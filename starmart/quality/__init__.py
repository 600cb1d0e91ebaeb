"""Jobs that profile, check and reconcile the sources and the warehouse."""
