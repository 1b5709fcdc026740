"""End-to-end jobs over a folder of Parquet tables.

* ``corpus``      profiling, duplicates, near copies, the analysis report
* ``labels``      label-list parsing, codes, vocabulary, counts and audits
* ``lengths``     characters, words, percentiles, histograms, term statistics
* ``tokens``      WordPiece counts and encodings, encoder inference
* ``splits``      seeded shuffles, batches, stratified splits
* ``evaluation``  losses and metrics of exported encoder logits
* ``linear``      the linear head: scoring, serving, checkpoints
* ``training``    training the linear head
* ``dataset``     dataset preparation and prepared-split reading
* ``requests``    request-log health per client
"""
