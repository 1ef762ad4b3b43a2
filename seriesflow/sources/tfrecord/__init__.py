"""TFRecord files of ``Example`` messages as a Spark source and sink.

``codec`` frames, checksums and encodes records; ``payloads`` decodes
record files held as binary columns; ``datasource`` registers the
``tfrecord`` format for ``spark.read`` and ``DataFrame.write``.
"""
