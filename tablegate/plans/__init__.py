"""End-to-end jobs that combine operators and write to a store or a folder. Reruns do not create duplicates."""
