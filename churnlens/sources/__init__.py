"""Readers and writers: feeds, bronze layer, exports, manifests."""
