"""Views, standard reports, sliceable measures and report page tables.

Sales returns are regular fact rows: they reduce sums and are included in counts. ``sale_id`` is the fact table's
primary key, so transactions use a row count rather than a distinct count.
"""
