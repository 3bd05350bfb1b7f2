"""shelfmend: cleaning jobs for book catalogs, written as Spark DataFrame transformations.

A catalog here is a pair of dimension tables (``authors``, ``subjects``) and the
many-to-many link tables that point at them (``author_book``, ``book_subject``).
The library merges duplicate authors on a Unicode-aware match key, tidies and
splits subject labels, relinks books to match, and reports on the tables.

Modules:

* ``shelfmend.functions``  column expressions (match keys, label cleaning).
* ``shelfmend.operators``  DataFrame-to-DataFrame steps (keys, merge, clean, split,
  ranking, profiles, sketches).
* ``shelfmend.sources``    reading the catalog with declared schemas, writing results.
* ``shelfmend.plans``      whole jobs and named reports over a catalog folder.
* ``shelfmend.streaming``  the same work over tables read as streams.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
