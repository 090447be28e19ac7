"""Column expressions for ratings, timestamps, titles, genres and delimited fields. All run in the JVM."""
