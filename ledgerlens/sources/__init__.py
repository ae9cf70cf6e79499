"""Raw table schemas, readers, curation of repeated deliveries, and report sinks."""
