"""These tests share the session and table folders of the tests one level up."""
