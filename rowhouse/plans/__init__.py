"""Jobs that load, publish and refresh a dataset."""
