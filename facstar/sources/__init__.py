"""Readers and writers: registry tables, CSV, the versioned warehouse store and JDBC."""
