SELECT vec_id::VARCHAR AS cell_id, 'dim_' || unnest(range(1, 65)) AS dim, unnest(embedding)::DOUBLE AS value
FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
