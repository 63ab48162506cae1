-- Saved centroid lines as typed centroids; complete when the iteration has a cost line.
SELECT run_name, iteration, (line_no - 1)::INTEGER AS cluster_id,
       list_transform(regexp_extract_all(regexp_replace(line, '\r$', ''), '[^ \t]+'), lambda x: x::DOUBLE) AS centroid,
       EXISTS (SELECT 1 FROM run_files c WHERE c.kind = 'cost' AND c.run_name = f.run_name
               AND c.iteration = f.iteration) AS complete
FROM run_files f WHERE kind = 'cent'
