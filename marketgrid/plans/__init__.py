"""Complete jobs of (spark, root): read the landed tables under root, compose operators,
write their tables and return what they produce."""
