"""Jobs that modify the store: load, transform, verify, the nightly run of all three, and maintenance."""
