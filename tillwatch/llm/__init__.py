"""Text corpus preparation for language model training: filtering, deduplication, decontamination and encoding."""
