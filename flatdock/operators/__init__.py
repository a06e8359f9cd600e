"""DataFrame-to-DataFrame transformations.

Most take a *lines* DataFrame: one row per physical line, with ``file_id`` (any type), ``line_pos``
(an integer that orders lines within a file and may have gaps) and ``line``. No operator requires
all rows of a file, or of any other key, to fit in a single task.
"""
