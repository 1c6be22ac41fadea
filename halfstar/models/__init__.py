"""Rating prediction models, with utilities for tuning and comparing them.

A fitted model provides `predict(rows)`, which adds a `prediction` column to rows with `user_id` and
`movie_id`, and `save(version)`. Its class provides `load(version)`.
"""
