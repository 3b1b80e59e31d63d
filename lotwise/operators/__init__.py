"""Pure ``DataFrame -> DataFrame`` steps of the markdown jobs."""
