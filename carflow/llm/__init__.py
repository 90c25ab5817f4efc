"""Preparation of language-model training data: documents, web pages and embeddings as Spark jobs."""
