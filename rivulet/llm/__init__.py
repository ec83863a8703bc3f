"""Preparation of language-model training data: cleaning, near-duplicates, mixing,
formatting, tokenizing and sharding, each as Spark jobs over whole tables."""
