-- The distinct, usable pairs of id and text among the posts.
SELECT DISTINCT post_id::VARCHAR AS identifier, message AS text
FROM posts
WHERE post_id IS NOT NULL AND length(message) <= 1000000
