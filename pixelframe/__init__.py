"""Image analytics on Apache Spark: transfer, decode, embed, project and classify large photo collections."""

__version__ = "0.1.0"
