-- Every config file, with its JSON if that is an object and otherwise null.
SELECT path, modified_at, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS config
FROM (SELECT *, try_cast(content AS JSON) AS parsed FROM stored_files WHERE ends_with(path, '.json'))
