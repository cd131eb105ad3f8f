from tests.fixtures import data_root, odd_books, small_tasks, spark, store

__all__ = ["data_root", "odd_books", "small_tasks", "spark", "store"]
