"""Annotators trained on hand-annotated text using MLlib and count tables. Training and inference are distributed."""
