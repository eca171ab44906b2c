-- The loaded users as the strings of the release format.
SELECT
    id::VARCHAR AS "Id",
    reputation::VARCHAR AS "Reputation",
    strftime(creation_date, '%Y-%m-%dT%H:%M:%S.%f') AS "CreationDate",
    display_name AS "DisplayName",
    strftime(last_access_date, '%Y-%m-%dT%H:%M:%S.%f') AS "LastAccessDate",
    website_url AS "WebsiteUrl",
    location AS "Location",
    profile_image_url AS "ProfileImageUrl",
    about_me AS "AboutMe",
    views::VARCHAR AS "Views",
    up_votes::VARCHAR AS "UpVotes",
    down_votes::VARCHAR AS "DownVotes",
    age::VARCHAR AS "Age",
    account_id::VARCHAR AS "AccountId",
    email_hash AS "EmailHash"
FROM site_users
