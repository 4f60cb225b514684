"""Preparation of text, chats and embeddings for training language models."""
