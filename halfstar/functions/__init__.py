"""Column expressions for ratings, timestamps, titles and genres; all are evaluated in the JVM."""
