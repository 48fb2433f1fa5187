"""Raw table schemas, stage tables and text interchange formats."""
