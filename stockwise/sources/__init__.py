"""Table loading with declared schemas, text export, snapshots and upserts."""
