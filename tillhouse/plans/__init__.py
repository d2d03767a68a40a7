"""Jobs that perform multiple writes: the nightly refresh and table repairs."""
