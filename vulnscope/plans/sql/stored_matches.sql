-- The matches of the usable reports of known images.
SELECT image_id, m.* FROM {{flatten_matches}} m JOIN images USING (image_name)
