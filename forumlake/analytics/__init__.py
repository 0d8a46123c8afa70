"""Read-only analyses of activity, users, topics and visitors."""
