"""Structured Streaming jobs that keep raw tables and dimensions current as data arrives."""
