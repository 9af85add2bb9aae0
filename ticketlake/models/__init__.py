"""Batch inference over columns with user-supplied embedding, pair-scoring and language models."""
