"""Jobs taking a session and a table folder; SQL statements of their results in ``sql/``."""
