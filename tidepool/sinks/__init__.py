"""Where results go: text and CSV folders, JDBC tables, expiring sets, topics, the console."""
