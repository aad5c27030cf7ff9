"""The warehouse jobs: loads, staging views, marts, builds and incremental merges."""
