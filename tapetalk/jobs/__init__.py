"""Schedulable jobs. Tables, topics, paths and run times are passed in as arguments."""
