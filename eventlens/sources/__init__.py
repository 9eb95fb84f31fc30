"""The shop's input feeds: schemas, line decoding and source locations."""
