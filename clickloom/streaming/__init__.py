"""Long-running services built on Structured Streaming.

Each service stores its outputs and checkpoints under one root directory. When restarted with the same root, it
resumes without losing or duplicating rows.

No service sets a watermark: rows and redeliveries may arrive arbitrarily late and are still counted
exactly once. Seen ids are stored as compressed bitmaps in RocksDB rather than on the heap.

While running, each service compacts the small files it wrote and deletes its obsolete outputs.
"""
