"""Change tracking, late-arrival and point-in-time analysis of the append-only bronze history."""
