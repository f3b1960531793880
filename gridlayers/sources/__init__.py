"""Landed-table readers, feed decoders and encoders, CSV loads and writers."""
