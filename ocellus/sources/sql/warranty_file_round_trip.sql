SELECT unnest(['csv', 'json']) AS file_format, * FROM warranties
