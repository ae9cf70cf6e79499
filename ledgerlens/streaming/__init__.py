"""Reports maintained incrementally from the raw tables read as streams."""
