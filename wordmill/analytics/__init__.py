"""Analytics for annotated corpora: vocabulary, syntax, entities, networks and sentiment."""
