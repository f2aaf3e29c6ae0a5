"""Operators that turn raw documents and web pages into language-model training data."""
