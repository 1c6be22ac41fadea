"""The jobs. Each takes a session and the place of its input, and returns a DataFrame.

A job that stores something takes `output_dir`, and uses a scratch folder if none is given.
Beside a module, `<module>_sql` states in plain SQL (DuckDB) what its queries return; the tests
compare the two.
"""
